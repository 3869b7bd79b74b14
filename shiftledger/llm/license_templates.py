"""Default notice templates for license scanning, in SPDX template markup."""

# Any occurrence of one of these phrases counts as a mention of the license.
LICENSE_NAMES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _variable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_GRANTED = _variable(
    "grant", "licensed|licenced|released|distributed|available|published"
)
_LICENSE = _variable("spelling", "license|licence")
_UNDER = f"{_GRANTED} under {_optional('the terms of')} {_optional('the')}"
_GNU_GRANT = "you can redistribute it and/or modify it under the terms of the GNU"
_CC_BY_GRANT = f"{_UNDER} {_optional('a')} {_variable('family', 'CC BY|Creative Commons Attribution')}"
_CC_VERSION = _variable("version", r"1\.0|2\.0|2\.5|3\.0|4\.0|license|licence")
_NON_COMMERCIAL = _variable("use", "NC|NonCommercial")
_SHARE_ALIKE = _variable("sharing", "SA|ShareAlike")
_NO_DERIVATIVES = _variable("changes", "ND|NoDerivs|NoDerivatives")

# (label, template) pairs for the standard notices and key clauses of common licenses.
TEMPLATES = (
    ("mit", f"{_UNDER} MIT {_LICENSE}"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        f"{_variable('work', '.{1,120}')} to deal in the "
        f"{_variable('subject', 'Software|Materials')} without restriction",
    ),
    ("apache-2.0", f"{_UNDER} Apache {_LICENSE}, {_optional('Version')} 2.0"),
    (
        "gpl-2.0",
        f"{_UNDER} GNU General Public {_LICENSE}, {_variable('version', 'version 2|v2')}",
    ),
    (
        "gpl-3.0",
        f"{_UNDER} GNU General Public {_LICENSE}, {_variable('version', 'version 3|v3')}",
    ),
    *(
        (
            label,
            f"{_GNU_GRANT} {kind} Public License as published by the Free Software Foundation; "
            f"{_optional('either')} version {version}",
        )
        for label, kind, version in (
            ("gpl-2.0", "General", "2"),
            ("gpl-3.0", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3.0", "Lesser General", "3"),
            ("agpl-3.0", "Affero General", "3"),
        )
    ),
    (
        "mpl-2.0",
        f"is subject to the terms of the Mozilla Public {_LICENSE}, "
        f"{_variable('version', 'v|version')} 2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        f"permitted {_optional(_variable('condition', '.{1,80}'))} provided that the following "
        "conditions are met",
    ),
    (
        "isc",
        f"Permission to use, copy, modify, and{_optional('/or')} distribute this "
        f"{_variable('work', '.{1,40}')} for any purpose with or without fee is hereby granted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", f"{_UNDER} {_optional('a')} {_optional('Creative Commons')} CC0"),
    ("cc-by", f"{_CC_BY_GRANT} {_CC_VERSION}"),
    ("cc-by-sa", f"{_CC_BY_GRANT}-{_SHARE_ALIKE} {_CC_VERSION}"),
    ("cc-by-nd", f"{_CC_BY_GRANT}-{_NO_DERIVATIVES} {_CC_VERSION}"),
    ("cc-by-nc", f"{_CC_BY_GRANT}-{_NON_COMMERCIAL} {_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC_BY_GRANT}-{_NON_COMMERCIAL}-{_SHARE_ALIKE} {_CC_VERSION}"),
    (
        "cc-by-nc-nd",
        f"{_CC_BY_GRANT}-{_NON_COMMERCIAL}-{_NO_DERIVATIVES} {_CC_VERSION}",
    ),
    ("all-rights-reserved", "All rights reserved"),
)
