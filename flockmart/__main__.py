"""CLI entry point for ``python -m flockmart`` and ``spark-submit``."""

from flockmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
