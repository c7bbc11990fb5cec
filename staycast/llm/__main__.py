from staycast.cli import main
from staycast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
