"""Entry point for `python -m railgauge` and for `spark-submit`."""

from railgauge.cli import main

if __name__ == "__main__":
    main()
