from shelfspark.cli import main
from shelfspark.llm import jobs

main(modules=[jobs])
