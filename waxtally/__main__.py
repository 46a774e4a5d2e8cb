from waxtally.cli import main

main()
