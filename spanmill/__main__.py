from spanmill.cli import main

main()
