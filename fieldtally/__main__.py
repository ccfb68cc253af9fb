from fieldtally.cli import main

main()
