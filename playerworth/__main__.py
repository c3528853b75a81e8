"""Entry point for `python -m playerworth` and `spark-submit`."""

from playerworth.cli import main

if __name__ == "__main__":
    main()
