from cinderwatch.cli import main

main()
