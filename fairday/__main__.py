from fairday.cli import main

raise SystemExit(main())
