from wagecraft.cli import main

main()
