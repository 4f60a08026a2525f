"""``python -m chaffline.llm JOB ...`` runs one of the corpus preparation jobs."""

from chaffline.cli import main
from chaffline.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
