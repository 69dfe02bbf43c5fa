from minutebars.cli import main

main()
