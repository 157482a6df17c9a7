from shelfspark.cli import main

main()
