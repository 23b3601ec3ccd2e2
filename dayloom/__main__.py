"""Entry point for ``python -m dayloom`` and ``spark-submit dayloom/__main__.py``."""

from dayloom.cli import main

if __name__ == "__main__":
    main()
