from seriesflow.cli import main

main()
