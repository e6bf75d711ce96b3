from lakeshore.cli import main

main()
