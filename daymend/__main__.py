"""Entry point for ``python -m daymend`` and for ``spark-submit``."""

from daymend.cli import run

if __name__ == "__main__":
    run()
