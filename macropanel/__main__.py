"""CLI entry point for `python -m macropanel` and `spark-submit`."""

from macropanel.cli import main

if __name__ == "__main__":
    main()
