"""CLI entry point for `python -m rayfold` and `spark-submit rayfold/__main__.py`."""

from rayfold.cli import main

if __name__ == "__main__":
    main()
