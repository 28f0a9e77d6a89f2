"""Notice templates for common licenses, keyed by license label."""

# Public license names and the opening sentences of their standard notices.
LICENSE_NOTICES = {
    "mit": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "apache-2": [
        "Apache License, Version 2",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License",
    ],
    "bsd": [
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ],
    "mpl-2": [
        "Mozilla Public License, Version 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "gpl": ["GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License"],
    "agpl": ["GNU Affero General Public License"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc0": ["CC0 1.0 Universal"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "all-rights-reserved": ["All rights reserved"],
}
