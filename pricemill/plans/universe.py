"""Maintain the member list and the members' unadjusted bars."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pricemill.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    prefilter_by_keys,
)
from pricemill.operators.merging import find_new_rows
from pricemill.operators.universe import get_member_symbols, select_universe
from pricemill.plans.indicators import update_indicators
from pricemill.schemas import BAR_KEY, MEMBERS_SCHEMA
from pricemill.session import materialize
from pricemill.sources.warehouse import Warehouse

Symbols = DataFrame | Iterable[str]


def load_member_list(warehouse: Warehouse, symbols: Symbols) -> None:
    """Add symbols, given as strings or a ``symbol`` column, to the members table. Members are never removed."""
    if not isinstance(symbols, DataFrame):
        symbols = warehouse.spark.createDataFrame(
            [(symbol,) for symbol in symbols], MEMBERS_SCHEMA
        )
    warehouse.members.insert_missing(get_member_symbols(symbols))


def build_universe(warehouse: Warehouse, symbols: Symbols | None = None) -> None:
    """Add any new members, then append the members' bars that are missing from the unadjusted universe.

    Existing rows are never updated, so corrected bars require ``rebuild_universe``. After the first build,
    only newly written bars and the full history of new members are scanned. Rows are compared by key only,
    and full rows are fetched just for the missing keys.
    """
    if symbols is not None:
        load_member_list(warehouse, symbols)
    input_versions = warehouse.versions("bars", "members")
    processed_versions = warehouse.universe_raw.manifest().inputs
    if input_versions == processed_versions:
        return
    candidates = _read_member_bars_since(warehouse, processed_versions)
    if not warehouse.universe_raw.is_empty():
        existing_bars = warehouse.universe_raw.read_months_of(candidates)
        missing_keys = materialize(
            find_new_rows(existing_bars, candidates.select(BAR_KEY), BAR_KEY)
        )
        bars = warehouse.bars.read_months_of(missing_keys)
        if not fits_broadcast(missing_keys):
            # The join below will shuffle full rows, so prefilter to members, whose bars are the only possible matches.
            bars = prefilter_by_keys(bars, warehouse.members.read())
        candidates = bars.join(broadcast_if_small(missing_keys), BAR_KEY, "left_semi")
    warehouse.universe_raw.append(candidates)
    warehouse.universe_raw.record_inputs(input_versions)


def rebuild_universe(warehouse: Warehouse, symbols: Symbols | None = None) -> None:
    """Reload all members' bars, including corrections, and recompute the adjusted universe."""
    if symbols is not None:
        load_member_list(warehouse, symbols)
    input_versions = warehouse.versions("bars", "members")
    warehouse.universe_raw.replace(_read_member_bars_since(warehouse, None))
    warehouse.universe_raw.record_inputs(input_versions)
    update_indicators(warehouse)


def _read_member_bars_since(
    warehouse: Warehouse, versions: dict[str, int] | None
) -> DataFrame:
    """Return, without duplicates, the members' bars that may be new since the given bars and members table versions."""
    bars, members = warehouse.bars, warehouse.members
    if versions is None:
        return select_universe(bars.read(), members.read())
    new_members = members.read_written_since(versions["members"])
    existing_members = find_new_rows(new_members, members.read(), ["symbol"])
    recent_bars = select_universe(
        bars.read_written_since(versions["bars"]), existing_members
    )
    return recent_bars.union(select_universe(bars.read(), new_members))
