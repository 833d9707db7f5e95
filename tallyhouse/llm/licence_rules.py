"""Sentence patterns and matching rules for detecting common licences.

Sentence patterns apply to normalised text: lowercase words and numbers separated by single spaces,
with "licence" spelled "license", and "version 2.0" and "v2" both reduced to "2".
"""

_GRANT = (
    "(?<!not |never |longer )(?:licensed|released|distributed|published|available|modify it) "
    "under (?:the terms of )?(?:the |an? )?"
)
_NAMED = f"(?:{_GRANT}|spdx license identifier )"
_COMMONS = "(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:ative)?s)"
_AFTER_COMMONS_TERMS = "(?<=(?:cc by|attribution|(?:by|nc) (?:nc|sa|nd)|commercial|alike|derivs|derivatives) )"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_GNU_VERSION_PREFIX = "(?:public license|[al]?gpl)(?: as published by the free software foundation)?(?: either)?"

# Maps each known sentence's identifier to the regex that matches it.
SENTENCE_PATTERNS = {
    "AllRightsReserved": "all rights reserved",
    "PublicDomain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "UnlicenseOpening": "this is free and unencumbered software",
    "MitNamed": _NAMED + "mit",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "this permission notice (?:including the next paragraph )?shall be included",
    "IscNamed": _NAMED + "isc",
    "IscGrant": "distribute this software for any purpose with or without fee is hereby granted",
    "AsIs": "software is provided (?:by .{1,80} )?as is",
    "Bsd2Named": _NAMED + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Named": _NAMED + "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BsdGrant": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "used to endorse or promote products derived from this software",
    "Apache2Named": _NAMED + "apache (?:software )?(?:license )?2",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "distributed under the license is distributed on an as is basis",
    "ApacheSeeLicense": "see the license for the specific language governing permissions",
    "Mpl2Named": f"(?:{_NAMED}|subject to the terms of the )(?:mozilla public license|mpl) 2",
    "GplNamed": _NAMED + _GPL,
    "LgplNamed": _NAMED + _LGPL,
    "AgplNamed": _NAMED + _AGPL,
    "Gnu2": _GNU_VERSION_PREFIX + " 2",
    "Gnu21": _GNU_VERSION_PREFIX + r" 2\.1",
    "Gnu3": _GNU_VERSION_PREFIX + " 3",
    "OrLater": "(?<=[0-9] |license )or (?:at your option )?(?:any )?later",
    "GnuDetails": "general public license for more details",
    "GnuCopy": "you should have received a copy of the gnu",
    "Cc0Named": _NAMED + "(?:cc0|creative commons zero)",
    "CcBy": _NAMED + _COMMONS,
    "CcNonCommercial": f"(?<=cc by |attribution ){_NON_COMMERCIAL}",
    "CcShareAlike": f"(?<=cc by |attribution |nc |commercial ){_SHARE_ALIKE}",
    "CcNoDerivatives": f"(?<=cc by |attribution |nc |commercial ){_NO_DERIVATIVES}",
    "Cc3": _AFTER_COMMONS_TERMS + "3",
    "Cc4": _AFTER_COMMONS_TERMS + "4",
}

# Prefilter: only sentences containing one of these keywords are normalised and matched.
KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "distribut",
    "software",
    "domain",
    "released",
    "modify",
    "published",
    "available",
)

# Licence families, from most to least restrictive.
FAMILIES = ("restricted", "copyleft", "weak copyleft", "permissive", "public domain")

# Creative Commons licence variants and their optional version suffixes.
_COMMONS_TERMS = (
    ("CC-BY-NC-SA", "restricted", "CcBy CcNonCommercial CcShareAlike"),
    ("CC-BY-NC-ND", "restricted", "CcBy CcNonCommercial CcNoDerivatives"),
    ("CC-BY-NC", "restricted", "CcBy CcNonCommercial"),
    ("CC-BY-ND", "restricted", "CcBy CcNoDerivatives"),
    ("CC-BY-SA", "copyleft", "CcBy CcShareAlike"),
    ("CC-BY", "permissive", "CcBy"),
)
_COMMONS_VERSIONS = (("-4.0", " Cc4"), ("-3.0", " Cc3"), ("", ""))

# Each rule is (licence, family, consecutive sentence identifiers). The first matching rule consumes
# its sentences, so a longer sequence must be listed before any sequence it contains.
RULES = (
    ("AGPL-3.0-or-later", "copyleft", "AgplNamed Gnu3 OrLater"),
    ("AGPL-3.0", "copyleft", "AgplNamed Gnu3"),
    ("AGPL", "copyleft", "AgplNamed"),
    ("GPL-3.0-or-later", "copyleft", "GplNamed Gnu3 OrLater"),
    ("GPL-3.0", "copyleft", "GplNamed Gnu3"),
    ("GPL-2.0-or-later", "copyleft", "GplNamed Gnu2 OrLater"),
    ("GPL-2.0", "copyleft", "GplNamed Gnu2"),
    ("GPL", "copyleft", "GplNamed"),
    ("LGPL-3.0-or-later", "weak copyleft", "LgplNamed Gnu3 OrLater"),
    ("LGPL-3.0", "weak copyleft", "LgplNamed Gnu3"),
    ("LGPL-2.1-or-later", "weak copyleft", "LgplNamed Gnu21 OrLater"),
    ("LGPL-2.1", "weak copyleft", "LgplNamed Gnu21"),
    ("LGPL", "weak copyleft", "LgplNamed"),
    ("MPL-2.0", "weak copyleft", "Mpl2Named"),
    ("Apache-2.0", "permissive", "Apache2Named"),
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdEndorsement|Bsd3Named",
    ),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary|Bsd2Named"),
    ("MIT", "permissive", "MitGrant MitNotice|MitNamed"),
    ("ISC", "permissive", "IscGrant AsIs|IscNamed"),
    *(
        (licence + suffix, family, terms + version)
        for licence, family, terms in _COMMONS_TERMS
        for suffix, version in _COMMONS_VERSIONS
    ),
    ("CC0-1.0", "public domain", "Cc0Named"),
    ("Unlicense", "public domain", "UnlicenseOpening PublicDomain"),
    ("Public-Domain", "public domain", "PublicDomain"),
)

# Many licensed works also reserve all rights, so this rule applies only if no other rule matches.
FALLBACK_RULE = ("All-Rights-Reserved", "restricted", "AllRightsReserved")
