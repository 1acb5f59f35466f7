from dimkeeper.cli import main

main()
