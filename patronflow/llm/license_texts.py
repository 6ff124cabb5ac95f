"""Wording of common licence notices, by label; the scan's default templates.

The phrases are short names of licences. They count wherever their words
stand in a row. The notices are the texts that authors are told to put into
their files, and the one-line statements that often stand in their place.
"""

PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software."""),
    ("MIT", "Released under the MIT License"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""),
    ("GPL", "licensed under the GNU General Public License, version 3"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC-BY", "licensed under a Creative Commons Attribution 4.0 International License"),
]
