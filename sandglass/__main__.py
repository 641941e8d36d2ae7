"""Run a job: ``python -m sandglass JOB --input FOLDER --output FOLDER``."""

from sandglass.cli import main

if __name__ == "__main__":
    main()
