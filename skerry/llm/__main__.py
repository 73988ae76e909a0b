"""Command line: `python -m skerry.llm JOB --input FOLDER --output FOLDER [job options]`."""

from skerry.__main__ import main

if __name__ == "__main__":
    main(packages=["skerry.llm"])
