from moodtape.cli import main

main()
