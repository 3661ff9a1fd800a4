"""Entry point for the corpus CLI. Run with `python -m lapwright.llm` or `spark-submit`."""

from lapwright.llm.cli import main

if __name__ == "__main__":
    main()
