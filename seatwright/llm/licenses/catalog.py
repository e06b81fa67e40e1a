"""Default catalog of licences recognized by the scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class License:
    """A family of licences.

    Attributes:
        label: Name reported in scan results.
        openness: Permissiveness score, from 0 (no reuse allowed) to 1.
        identifiers: Lowercase SPDX identifiers, without version suffixes.
        phrases: Notice phrases to match, ignoring case and punctuation.
    """

    label: str
    openness: float
    identifiers: tuple[str, ...]
    phrases: tuple[str, ...]


def _cc_attribution_phrases(*suffixes: str) -> tuple[str, ...]:
    """Build notice phrases by combining each Creative Commons attribution prefix with each suffix."""
    prefixes = (
        "cc by",
        "cc attribution",
        "creative commons by",
        "creative commons attribution",
    )
    return tuple(f"{prefix} {suffix}" for prefix in prefixes for suffix in suffixes)


# "cc by" also occurs in ordinary English, so require an adjacent version or licensing term.
_CC_BY_PHRASES = (
    "creative commons attribution",
    "under cc by",
    "license cc by",
    *(
        f"cc by {word}"
        for word in ("1.0", "2.0", "2.5", "3.0", "4.0", "license", "licence")
    ),
)
_NO_DERIVATIVES_PHRASES = (
    "noderivs",
    "no derivs",
    "noderivatives",
    "no derivatives",
    "no derivative works",
)

# Common licences, with their SPDX identifiers and the usual wording of their notices.
LICENSES = (
    License(
        "public-domain", 1.0, ("cc0", "unlicense"), ("cc0", "into the public domain")
    ),
    License(
        "mit",
        1.0,
        ("mit",),
        ("mit license", "permission is hereby granted free of charge"),
    ),
    License(
        "bsd", 1.0, ("bsd", "0bsd"), ("bsd license", "use in source and binary forms")
    ),
    License("isc", 1.0, ("isc",), ("isc license",)),
    License("apache", 1.0, ("apache",), ("apache license",)),
    License("cc-by", 0.9, ("cc-by",), _CC_BY_PHRASES),
    License(
        "cc-by-sa",
        0.7,
        ("cc-by-sa",),
        _cc_attribution_phrases("sa", "sharealike", "share alike"),
    ),
    License("mpl", 0.7, ("mpl",), ("mozilla public license",)),
    License("epl", 0.7, ("epl",), ("eclipse public license",)),
    License("lgpl", 0.6, ("lgpl",), ("lesser general public license",)),
    License("gpl", 0.4, ("gpl",), ("general public license",)),
    License("gfdl", 0.4, ("gfdl",), ("free documentation license",)),
    License("agpl", 0.3, ("agpl",), ("affero general public license",)),
    License(
        "cc-by-nd",
        0.1,
        ("cc-by-nd",),
        _cc_attribution_phrases("nd", *_NO_DERIVATIVES_PHRASES),
    ),
    License(
        "cc-by-nc",
        0.1,
        ("cc-by-nc",),
        _cc_attribution_phrases("nc", "noncommercial", "non commercial"),
    ),
    License("all-rights-reserved", 0.0, (), ("all rights reserved",)),
)

# Many open licences also start with this notice, so it affects openness only if no other is found.
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Fallback for malformed tags and unknown identifiers.
UNRECOGNIZED = License("unrecognized", 0.2, (), ())

# Openness score for texts with no licence information.
DEFAULT_OPENNESS = 0.5

# SPDX exceptions that allow use without copyleft, mapped to the minimum openness they grant.
EXCEPTION_OPENNESS = {
    "autoconf-exception": 0.6,
    "bison-exception": 0.6,
    "classpath-exception": 0.6,
    "font-exception": 0.6,
    "gcc-exception": 0.6,
    "linux-syscall-note": 0.6,
    "llvm-exception": 0.6,
}
