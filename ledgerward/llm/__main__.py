from ledgerward.cli import main
from ledgerward.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
