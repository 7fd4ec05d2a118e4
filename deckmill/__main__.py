from deckmill.cli import main

raise SystemExit(main())
