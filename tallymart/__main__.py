from tallymart.cli import main

raise SystemExit(main())
