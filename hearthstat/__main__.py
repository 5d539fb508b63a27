from hearthstat.cli import main

main()
