"""Pieces of DuckDB SQL that the statements beside the queries share."""

# Unicode white space, as the inside of a character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"


def trim_sql(text: str) -> str:
    """``text`` without outer white space."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null_sql(text: str) -> str:
    """``text`` trimmed, or null if that leaves nothing or 'nan'."""
    return f"CASE WHEN lower({trim_sql(text)}) NOT IN ('', 'nan') THEN {trim_sql(text)} END"


def parse_date_sql(text: str, shape: str, form: str) -> str:
    """The date that ``text`` states in a strptime ``form``, provided that it has the regular ``shape``."""
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN try_strptime({text}, '{form}')::DATE END"


def override_tables(query: str, **tables: str) -> str:
    """``query`` as it would run if each named table held the result of another query."""
    results = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in tables.items()
    )
    renamed = ", ".join(f"{name} AS (SELECT * FROM new_{name})" for name in tables)
    return f"WITH {results} SELECT * FROM (WITH {renamed} SELECT * FROM ({query}))"
