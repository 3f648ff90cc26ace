"""Standard notice templates for well-known licences."""

# Notices and characteristic clauses of each licence family, as published by its maintainers.
TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        "This project is released under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "This project is distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU LGPL v3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "Public domain": (
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary "
        "and confidential.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or "
        "by any means without the prior written permission of the publisher.",
    ),
}

# Synthetic sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "A motorist lost the license and was released under strict conditions.",
    "She studied physics at MIT before she joined a software company.",
    "Apache Spark version 2.0 was distributed to every machine in the cluster.",
    "The general public has the right to use the library free of charge.",
    "All seats are reserved, and human rights groups were granted permission to attend.",
    "The House of Commons heard a creative proposal on international law.",
    "Please cc the author and the publisher on any later version of the file.",
    "The GNU compiler builds this program from source code on BSD and on Linux.",
    "Mozilla released a new version of its browser to the public.",
    "A licensed electrician may not work under these conditions without a permit.",
    "The domain name of the project is subject to the terms of the following agreement.",
    "Smoking is strictly prohibited in any part of the foundation's building.",
)

# Maps words that notices use interchangeably to their canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
}

# English stop words. N-grams made up only of these carry no information about the licence.
STOP_WORDS = (
    "a all an and any are as at be by can has if in into is it may no not of on one or that the "
    "this to was with you your"
).split()
