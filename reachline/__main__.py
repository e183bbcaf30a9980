from reachline.cli import main

raise SystemExit(main())
