"""Default templates for license scanning. See `licenses` for the markup syntax."""

from __future__ import annotations

# Bare license names. Their occurrences are also counted separately.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# Standard notices and opening grant clauses of public licenses, in their official wording.
NOTICES = (
    (
        "mit",
        """<<beginOptional>>Copyright <<var;name=holder;words=1-12>><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=work;words=1-10>> to deal in <<var;name=work;words=1-3>> without restriction""",
    ),
    (
        "apache-2.0",
        """<<beginOptional>>Licensed <<var;name=licensee;words=0-8>> under the<<endOptional>>
        Apache <<beginOptional>>Software<<endOptional>> License,
        <<beginOptional>>Version<<endOptional>> 2.0""",
    ),
    *(
        (
            label,
            f"""GNU {name} Public License
            <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
            <<beginOptional>>either<<endOptional>> version {version}""",
        )
        for label, name, version in (
            ("gpl-2.0", "General", "2"),
            ("gpl-3.0", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3.0", "Lesser General", "3"),
            ("agpl-3.0", "Affero General", "3"),
        )
    ),
    (
        "bsd",
        """Redistribution and use <<var;name=work;words=0-6>> in source and binary forms, with or
        without modification, are permitted provided that the following conditions are met""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute
        <<var;name=work;words=1-4>> for any purpose with or without fee is hereby granted""",
    ),
    (
        "mpl-2.0",
        """<<beginOptional>>subject to the terms of the<<endOptional>> Mozilla Public License,
        <<var;name=version;words=0-1>> 2.0""",
    ),
    (
        "unlicense",
        "This is free and unencumbered <<var;name=work;words=1-3>> released into the public domain",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    *(
        (
            f"cc-{terms.lower()}-{version}",
            f"""<<beginOptional>>Licensed under <<var;name=article;words=0-1>><<endOptional>>
            CC {terms} {version} <<beginOptional>>International<<endOptional>>""",
        )
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
)
