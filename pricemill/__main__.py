"""CLI entry point: ``python -m pricemill --help``."""

from pricemill.cli import main

if __name__ == "__main__":
    main()
