"""Licence notices that the licence scan looks for: short statements, usual headers and distinctive paragraphs.

Covered, by SPDX identifier:

* permissive: MIT, ISC, Zlib, BSL-1.0, Apache-1.1, Apache-2.0, BSD (all variants, which share their
  first paragraph), PostgreSQL, Artistic-2.0
* copyleft: GPL-2.0, GPL-3.0, LGPL-2.0, LGPL-2.1, LGPL-3.0, AGPL-3.0, MPL-1.1, MPL-2.0, EPL-1.0, EPL-2.0,
  CDDL (any version), CDDL-1.0, CDDL-1.1, EUPL-1.2
* public domain: Unlicense, CC0-1.0, WTFPL
* Creative Commons: CC-BY, CC-BY-SA, CC-BY-NC, CC-BY-ND, CC-BY-NC-SA and CC-BY-NC-ND, each in versions
  2.0, 2.5, 3.0 and 4.0

Words in braces tell a licence or its version from others; they must be in a text as they stand here.
"""


def _gnu(name: str, short: str, version: str) -> list[str]:
    """Statements and headers of a GNU licence; the header names the version apart from the licence."""
    return [f"{{GNU {name}, version {version}}}", f"{{GNU {name} v{version}}}", f"{{version {version} of the GNU {name}}}",
            f"{{licensed under the {short}v{version}}}", f"{{released under the {short}v{version}}}",
            f"{{GNU {short} version {version}}}", f"{{GNU {short} v{version}}}",
            f"redistribute it and/or modify it under the {{terms of the GNU {name} as published by the Free Software "
            f"Foundation}}, either {{version {version} of the License}}"]


def _creative_commons(terms: str, name: str, version: str) -> list[str]:
    if version != "4.0":
        name = name.replace("NoDerivatives", "NoDerivs")
    return [f"{{CC {terms} {version}}}", f"{{Creative Commons {name} {version}}}",
            f"{{creativecommons.org/licenses/{terms.lower()}/{version}}}"]


NOTICES = {
    "MIT": ["{under the MIT License}", "{The MIT License (MIT)}",
            "Permission is hereby granted, free of charge, {to any person obtaining a copy of this software}"],
    "ISC": ["{under the ISC License}",
            "Permission to {use, copy, modify, and/or distribute this software for any purpose} with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Permission to {use, copy, modify, and distribute this software for any purpose} with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Zlib": ["{under the zlib License}",
             "In no event will the authors be held liable for any damages arising from the use of this software",
             "The origin of this software must not be misrepresented; you must not claim that you wrote the original software"],
    "BSL-1.0": ["{Boost Software License, Version 1.0}"],
    "Apache-1.1": ["{Apache Software License, Version 1.1}"],
    "Apache-2.0": ["{Apache License, Version 2.0}", "{Apache License 2.0}", "{under the Apache 2.0} license",
                   "{apache.org/licenses/LICENSE-2.0}"],
    "BSD": ["{under the BSD License}", "{BSD 2-Clause License}", "{BSD 3-Clause License}", "{under a BSD-style license}",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "PostgreSQL": ["{under the PostgreSQL License}",
                   "Permission to {use, copy, modify, and distribute this software and its documentation for any purpose, "
                   "without fee, and without a written agreement} is hereby granted"],
    "Artistic-2.0": ["{Artistic License 2.0}", "{Artistic License, Version 2.0}"],
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "MPL-1.1": ["{Mozilla Public License Version 1.1}"],
    "MPL-2.0": ["{Mozilla Public License, v. 2.0}", "{Mozilla Public License, version 2.0}", "{Mozilla Public License 2.0}"],
    "EPL-1.0": ["{Eclipse Public License v1.0}", "{Eclipse Public License v. 1.0}", "{Eclipse Public License 1.0}",
                "{Eclipse Public License, version 1.0}"],
    "EPL-2.0": ["{Eclipse Public License v2.0}", "{Eclipse Public License v. 2.0}", "{Eclipse Public License 2.0}",
                "{Eclipse Public License, version 2.0}"],
    "CDDL": ["{Common Development and Distribution License (the License)}"],
    "CDDL-1.0": ["{Common Development and Distribution License, Version 1.0}", "{Common Development and Distribution License 1.0}"],
    "CDDL-1.1": ["{Common Development and Distribution License, Version 1.1}", "{Common Development and Distribution License 1.1}"],
    "EUPL-1.2": ["{European Union Public Licence v. 1.2}", "{under the EUPL, version 1.2}", "{under the EUPL v1.2}"],
    "Unlicense": ["{This is free and unencumbered software released into the public domain}", "{licensed under the Unlicense}",
                  "{released under the Unlicense}"],
    "CC0-1.0": ["{CC0 1.0 Universal}", "{creativecommons.org/publicdomain/zero/1.0}"],
    "WTFPL": ["{Do What The Fuck You Want To Public License}"],
}

for _terms, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_terms}-{_version}"] = _creative_commons(_terms, _name, _version)

# one line that names the identifier; the variants of BSD have their own, and CDDL has none without a version
_IDENTIFIERS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "CDDL": []}
for _license, _notices in NOTICES.items():
    _notices += [f"{{SPDX-License-Identifier: {x}}}" for x in _IDENTIFIERS.get(_license, [_license])]

# How the whole texts of licences begin that name other licences, and about how many words they have.
LICENSE_TEXTS = {
    "GPL-2.0": ("{GNU General Public License Version 2, June 1991}", 3000),
    "GPL-3.0": ("{GNU General Public License Version 3, 29 June 2007}", 5800),
    "LGPL-2.0": ("{GNU Library General Public License Version 2, June 1991}", 4300),
    "LGPL-2.1": ("{GNU Lesser General Public License Version 2.1, February 1999}", 4500),
    "LGPL-3.0": ("{GNU Lesser General Public License Version 3, 29 June 2007}", 1300),
    "AGPL-3.0": ("{GNU Affero General Public License Version 3, 19 November 2007}", 5700),
    "MPL-2.0": ("{Mozilla Public License Version 2.0 1. Definitions}", 2700),
    "EPL-2.0": ("{Eclipse Public License - v 2.0 The accompanying program}", 2400),
    "CDDL-1.0": ("{Common Development and Distribution License (CDDL) Version 1.0}", 2500),
    "CDDL-1.1": ("{Common Development and Distribution License (CDDL) Version 1.1}", 2600),
}
