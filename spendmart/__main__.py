from spendmart.cli import main

raise SystemExit(main())
