"""Entry point for `python -m hearthgrid` and spark-submit."""

from hearthgrid.cli import main

if __name__ == "__main__":
    main()
