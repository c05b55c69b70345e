"""License names and standard notices used as templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. ``min_score`` is the similarity threshold; 1 is an exact match."""

    label: str
    text: str
    min_score: float = 0.8


LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License", 1.0),
    LicenseTemplate("apache", "Apache License", 1.0),
    LicenseTemplate("gpl", "General Public License", 1.0),
)

# Short forms and the standard notices prescribed by the licenses.
LICENSE_NOTICES = (
    LicenseTemplate("lgpl", "Lesser General Public License", 1.0),
    LicenseTemplate("agpl", "Affero General Public License", 1.0),
    LicenseTemplate("mpl", "Mozilla Public License", 1.0),
    LicenseTemplate("cc-by", "CC BY 4.0", 1.0),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("cc0", "CC0 1.0", 1.0),
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
