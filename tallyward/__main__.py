from tallyward.cli import main

raise SystemExit(main())
