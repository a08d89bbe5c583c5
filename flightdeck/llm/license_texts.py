"""License notices and the granting passages of license texts, as their stewards publish them.

Disclaimers are left out: licenses share them, and copies often alter them.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """``telling`` has the phrases that a passage can't lack, because they tell the license from its relatives."""

    label: str
    telling: tuple[str, ...]
    text: str


NOTICES = [
    Template("mit", ("mit license",), "Released under the MIT License"),
    Template("apache-2", ("apache", "2"), "Licensed under the Apache License, Version 2.0"),
    Template("gpl-3", ("gnu general", "3"), "This work is licensed under the GNU General Public License, version 3"),
    Template("cc-by-nc", ("cc by nc",), "Licensed under CC BY-NC 4.0"),
    Template("cc-by", ("creative commons attribution 4 0",),
             "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", ("creative commons attribution sharealike",),
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("cc-by-nc", ("creative commons attribution noncommercial 4 0",),
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

GRANTS = [
    Template("mit", ("to deal in the software without restriction",), """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:"""),
    Template("isc", ("with or without fee is hereby granted",), """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""),
    Template("bsd", ("redistributions in binary form must reproduce",), """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""),
    Template("apache-2", ("apache license",), """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""),
    *[Template(f"{label}-{version}", (f"gnu {name} license".lower(), f"version {version}"), f"""
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""")
      for label, name, work, version in [
          ("gpl", "General Public", "program", 2), ("gpl", "General Public", "program", 3),
          ("lgpl", "Lesser General Public", "library", 3), ("agpl", "Affero General Public", "program", 3)]],
    Template("mpl-2", ("mozilla public license",), """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    Template("unlicense", ("released into the public domain",), """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]
