"""Entry point for `python -m hushgate` and spark-submit."""

from hushgate.cli import main

if __name__ == "__main__":
    main()
