"""Templates for common license texts and notices.

`[...]` is optional, `{a|b}` matches one of the alternatives, and `<name:n>` is a wildcard for 1 to
n words. Case, punctuation and line breaks are ignored.
"""

GRANT_PHRASE = "{licensed|released|distributed|published|available} under [the terms of] [{the|a|an}]"
LICENSE = "{license|licence}"
SPDX = "SPDX-License-Identifier:"

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> to deal
in the <work:3> without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the <work:3>, and to permit persons
to whom the <work:3> {is|are} furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [(including the next paragraph)] shall be
included in all copies or substantial portions of the <work:1>.
"""

ISC_TEXT = """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
[<bullet:1>] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
[<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

BSD_ENDORSEMENT = """
[<bullet:1>] Neither the {name|names} of <holder:12> nor the names of {its|their} contributors may
be used to endorse or promote products derived from this software without specific prior written
permission.
"""

BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED [BY <holder:12>] "AS IS"'

GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the GNU %s General
Public License [version <number:2>] as published by the Free Software Foundation
"""

# Maps each Creative Commons license code to the terms that follow "Attribution" in its full name.
CREATIVE_COMMONS = {
    "by": "",
    "by-sa": "{ShareAlike|Share Alike}",
    "by-nd": "{NoDerivatives|NoDerivs}",
    "by-nc": "{NonCommercial|Non Commercial}",
    "by-nc-sa": "{NonCommercial|Non Commercial} {ShareAlike|Share Alike}",
    "by-nc-nd": "{NonCommercial|Non Commercial} {NoDerivatives|NoDerivs}",
}

GPL = "[GNU] {General Public License [(GPL)]|GPL}"

# (label, template) pairs.
LICENSE_TEMPLATES = (
    ("mit", MIT_TEXT),
    ("mit", f"{{{GRANT_PHRASE} MIT {LICENSE}|{SPDX} MIT}}"),
    ("isc", ISC_TEXT),
    ("isc", f"{{{GRANT_PHRASE} ISC {LICENSE}|{SPDX} ISC}}"),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    (
        "bsd-2-clause",
        f"{{{GRANT_PHRASE}|{SPDX}}} {{BSD 2-Clause|2-Clause BSD}} [{LICENSE}]",
    ),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    (
        "bsd-3-clause",
        f"{{{GRANT_PHRASE}|{SPDX}}} {{BSD 3-Clause|3-Clause BSD}} [{LICENSE}]",
    ),
    (
        "apache-2.0",
        f"{{{GRANT_PHRASE}|{SPDX}}} Apache [{LICENSE}] {{[Version] 2.0|v2.0}}",
    ),
    (
        "mpl-2.0",
        f"{{{GRANT_PHRASE}|subject to the terms of the}} Mozilla Public License [<v:1>] 2.0",
    ),
    ("gpl", GNU_NOTICE % ""),
    ("lgpl", GNU_NOTICE % "{Lesser|Library}"),
    ("agpl", GNU_NOTICE % "Affero"),
    *[
        (f"gpl-{version}.0", template)
        for version in (2, 3)
        for template in (
            f"{{{GRANT_PHRASE}|{SPDX}}} {{{GPL} {{[version] {version}|v{version}}}|GPLv{version}}} [.0]",
            f"{GNU_NOTICE % ''} [either] version {version} [of the License]",
        )
    ],
    *[
        (
            f"cc-{code}",
            f"{GRANT_PHRASE} {{CC {code}|Creative Commons Attribution {terms}}} {{2|3|4}}.0",
        )
        for code, terms in CREATIVE_COMMONS.items()
    ],
    ("cc0", f"{{{GRANT_PHRASE}|{SPDX}}} [Creative Commons] CC0 [1.0]"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("copyright", "Copyright {(c)|©} <year_and_holder:12> All rights reserved."),
)
