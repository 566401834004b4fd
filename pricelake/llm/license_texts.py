"""Licence texts and the usual names of licences, by SPDX id.

The folder ``licenses`` holds a full text of each licence. Copies of a text differ in ways that
spelling and layout don't cover: a title above it, the appendix on how to apply it, an
address. Each such wording is a text of its own here. A text of the GNU licences
doesn't say whether later versions may be used, so it counts as that version only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib.resources import files

NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "0BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache Software License 2.0",
        "Apache Software License, Version 2.0", "Apache 2.0 License", "Apache 2.0", "Apache 2 License", "Apache 2", "Apache v2",
        'Apache License, Version 2.0 (the "License")',
    ),
    "Artistic-1.0-Perl": (),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD-2-Clause": (
        "BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License",
        'BSD 2-Clause "Simplified" License',
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License",
        "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License',
    ),
    "BSL-1.0": ("Boost Software License 1.0", "Boost Software License, Version 1.0", "Boost Software License"),
    "CC0-1.0": (
        "CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 Universal License", "CC0", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0",
        "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "MIT": ("MIT License", "MIT License (MIT)", "Expat License", "MIT/Expat License", "MIT (Expat) License"),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License v1.1", "MPL 1.1"),
    "MPL-2.0": (
        "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0",
        "MPL 2.0", "MPL v2.0", "MPLv2",
    ),
    "OFL-1.1": ("SIL Open Font License 1.1", "SIL Open Font License, Version 1.1", "Open Font License 1.1"),
    "Unlicense": ("The Unlicense",),
    "WTFPL": ("WTFPL License", "WTFPL Version 2", "Do What The Fuck You Want To Public License"),
    "Zlib": ("zlib License", "zlib/libpng License"),
}
GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
    "GFDL": ("Free Documentation License", ("1.1", "1.2", "1.3")),
}
LATER = ("or later", "or any later version", "or (at your option) any later version")
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Words that stand alone in other meanings; they name a licence only after "licensed under" and the like.
AMBIGUOUS = frozenset({"0BSD", "ISC", "MIT", "Unlicense", "WTFPL", "Zlib", "CC0", "Apache 2", "Apache v2"})

END_OF_TERMS = "END OF TERMS AND CONDITIONS"
ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
# Notices for the head of a file, as the licences themselves give them.
FILE_NOTICES = {
    "Apache-2.0": ("Apache-2.0", r"Licensed under the Apache License.*limitations under the License\."),
    "GPL-2.0-only": ("GPL-2.0-or-later", r"This program is free software;.*?02110-1301 USA\."),
    "GPL-3.0-only": ("GPL-3.0-or-later", r"This program is free software:.*?licenses/>\."),
    "LGPL-2.1-only": ("LGPL-2.1-or-later", r"This library is free software;.*?02110-1301\s+USA"),
    "MPL-2.0": ("MPL-2.0", r"This Source Code Form is subject to.*?MPL/2\.0/\."),
}
SHORT = 5000  # characters; only texts up to this length are usual below a title


def names() -> Iterator[tuple[str, str]]:
    """(SPDX id, name) of every usual name of a licence."""
    for spdx, usual in NAMES.items():
        yield from ((spdx, name) for name in (spdx, *usual))
    for short, (long, versions) in GNU.items():
        for version in versions:
            numbers = {version, version.removesuffix(".0")}
            written = [f"{x} {v}{n}" for x in (long, f"GNU {long}", short, f"GNU {short}") for v in ("", "v", "version ") for n in numbers]
            written += [f"{short}v{n}" for n in numbers] + [f"GNU {long} ({short}) version {n}" for n in numbers]
            yield from ((f"{short}-{version}-only", name + end) for name in written for end in ("", " only"))
            yield from ((f"{short}-{version}-or-later", f"{name} {end}") for name in written for end in LATER)
    for short, long in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"3.0": " Unported", "4.0": " International"}.get(version, " Generic")
            for name in (f"CC {short} {version}", f"Creative Commons {long} {version}", f"Creative Commons {long} {version}{scope}"):
                yield from ((f"CC-{short}-{version}", name + end) for end in ("", " License"))


def wordings(text: str) -> set[str]:
    """``text`` with and without its appendix, with each address, list marks and kind of link, on many lines and on one."""
    found = {text}
    if END_OF_TERMS in text:
        found.add(text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)])
    if ADDRESS.search(text):
        found |= {ADDRESS.sub(address, x) for x in found for address in ADDRESSES}
    if len(text) <= SHORT:
        found |= {re.sub(r"(?m)^\s*\d\.? ", "* ", x) for x in found}
    found |= {x.replace("https://", "http://") for x in found}
    return found | {" ".join(x.split()) for x in found}


def full_texts() -> Iterator[tuple[str, str]]:
    """(SPDX id, text) of the folder ``licenses``."""
    for file in files("pricelake.llm").joinpath("licenses").iterdir():
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


def known_texts(texts: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """(SPDX id, text) of all wordings of the full ``texts`` and of the notices that name a licence."""
    called = list(names())
    known = set()
    for spdx, name in called:
        known.add((spdx, f"Licensed under {name}"))
        if name not in AMBIGUOUS:
            known |= {(spdx, name), (spdx, f"The {name}")}
    for spdx, text in texts:
        for wording in wordings(text):
            known.add((spdx, wording))
            if len(text) <= SHORT:
                known |= {(spdx, f"{title}\n{wording}") for s, name in called if s == spdx for title in (name, f"The {name}")}
        if spdx in FILE_NOTICES:
            notice_id, pattern = FILE_NOTICES[spdx]
            known |= {(notice_id, wording) for wording in wordings(re.search(pattern, text, re.S)[0])}
    return sorted(known)
