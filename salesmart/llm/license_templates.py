"""Default notice templates for the license scan."""

# Standard text of common licenses, keyed by SPDX identifier where one exists: the short statements
# found in footers and file headers, and the opening sentence of the license's standard notice.
LICENSE_TEMPLATES = {
    "AGPL-3.0": ["GNU Affero General Public License"],
    "All-Rights-Reserved": ["All rights reserved"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "GPL-2.0": ["General Public License, version 2"],
    "GPL-3.0": ["General Public License, version 3"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "LGPL": ["GNU Lesser General Public License"],
    "MIT": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
