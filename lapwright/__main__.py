"""CLI entry point for `python -m lapwright` and `spark-submit`."""

from lapwright.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
