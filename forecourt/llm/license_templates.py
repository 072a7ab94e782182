"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled license text and the minimum percentage of its words that must match in order."""

    label: str
    text: str
    min_percent: int = 100


#: Names of the most common licenses, which require an exact match.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

#: Additional license names, and phrases that grant or reserve rights.
RIGHTS_PHRASES = (
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("all-rights-reserved", "All rights reserved"),
)

#: Standard license notices, which allow fuzzy matches because authors often edit them.
LICENSE_NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
        70,
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        70,
    ),
    *(
        Template(
            label,
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the {name} as published by the Free Software Foundation, either version 3 of
            the License, or (at your option) any later version.""",
            70,
        )
        for label, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        70,
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        70,
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
        70,
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
        70,
    ),
)

TEMPLATES = LICENSE_NAMES + RIGHTS_PHRASES + LICENSE_NOTICES
