from jewelcase.cli import main

raise SystemExit(main())
