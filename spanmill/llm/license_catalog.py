"""Catalog of known licenses, with their notice phrases and reuse restriction scores."""

from __future__ import annotations

import re

# Reuse restriction scores, from 0 (unrestricted) to 1 (fully restricted).
FREE = 0.0
PERMISSIVE = 0.1
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT = 0.6
LIMITED_USE = 0.8
RESERVED = 1.0

# Restriction score by license family (the lowercase SPDX identifier without its version).
RESTRICTIONS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], FREE),
    **dict.fromkeys(
        ["mit", "apache", "bsd", "isc", "zlib", "bsl", "psf", "cc-by"], PERMISSIVE
    ),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], WEAK_COPYLEFT),
    **dict.fromkeys(["gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"], COPYLEFT),
    **dict.fromkeys(
        ["cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd", "busl", "sspl"],
        LIMITED_USE,
    ),
    "reserved": RESERVED,
}

# SPDX exceptions that let other works link to a copyleft work without inheriting its terms.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
    "font-exception",
)

# Normalized form of the tag that precedes an SPDX license expression.
IDENTIFIER_TAG = "spdx license identifier"

# Maps license notice phrases to license families.
NOTICE_PHRASES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "general public license": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
}


def license_family(identifier: str) -> str:
    """Return the lowercase identifier up to its version, e.g. ``gpl`` for ``GPL-3.0-or-later``."""
    return re.split(r"-\d|\+", identifier.lower(), maxsplit=1)[0]


def restriction(label: str) -> float:
    return RESTRICTIONS.get(label, UNKNOWN)
