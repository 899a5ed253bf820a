"""Entry point for `python -m ballast` and for spark-submit."""

from ballast.cli import main

if __name__ == "__main__":
    main()
