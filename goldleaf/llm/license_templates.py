"""The wording of common licence notices, by SPDX identifier; a licence may have several.

Words in brackets tell a licence from its other versions and variants: a notice must have them just so, side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

_NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the [MIT] License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2].0."),
    ("Apache-2.0", """Licensed under the Apache License, Version [2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", "This work is licensed under the [GNU General Public License], version [3]."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General
Public License] as published by the Free Software Foundation, either version [3] of the License, or (at your option) any later
version."""),
    ("BSD-1-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. [2.0]. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons [Attribution 4].0 International License."),
    ("CC-BY-4.0", "Licensed under [CC BY 4].0."),
    ("CC-BY-SA-4.0", "Licensed under [CC BY-SA 4].0."),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4].0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in [binary form] must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote] products
derived from this software without specific prior written permission."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-1.0", "made available under the terms of the [Eclipse] Public License [v1.0]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse] Public License [2.0]"),
    ("BSL-1.0", "Distributed under the [Boost] Software License, Version 1.0."),
)

_GNU = (("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)),
        ("AGPL", "Affero General", ("3",)))
_VARIANTS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _versions() -> Iterator[tuple[str, str]]:
    """The notices of the GNU and Creative Commons licences, which differ in version and variant only."""
    for short, kind, versions in _GNU:
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            yield name, f"This work is licensed under the [GNU {kind} Public License], version [{version}]."
            yield name, f"This work is licensed under the [GNU {kind} Public License] [v{version}]."
            yield name, (f"you can redistribute it and/or modify it under the terms of the [GNU {kind} Public License] as published "
                         f"by the Free Software Foundation, either version [{version}] of the License, or (at your option) any later version.")
    for short, kind in _VARIANTS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{version}"
            yield name, f"Licensed under [CC {short} {version}]."
            yield name, f"This work is licensed under a Creative Commons [{kind} {version}] International License."
            yield name, f"This work is licensed under a Creative Commons [{kind} {version}] Unported License."
    yield "CC0-1.0", "Licensed under [CC0] 1.0."


TEMPLATES: tuple[tuple[str, str], ...] = (*_NOTICES, *(notice for notice in _versions() if notice not in _NOTICES))
