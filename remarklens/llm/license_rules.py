"""Signatures of licenses, each a label and a regular expression over words.

Texts are compared as lower-case words one blank apart, without punctuation, so
"GPL-2.0" reads "gpl 2 0". A rule begins with a plain word, which a text must hold
before the rule is tried. Rules that stand earlier go first where detections
overlap: identifiers and notices with a version, then names, then passages.
"""

RULES = r"""
gpl-3.0-or-later        gpl 3 0 or later
gpl-3.0-only            gpl 3 0 only
gpl-2.0-or-later        gpl 2 0 or later
gpl-2.0-only            gpl 2 0 only
gpl-1.0-or-later        gpl 1 0 or later
lgpl-3.0-or-later       lgpl 3 0 or later
lgpl-3.0-only           lgpl 3 0 only
lgpl-2.1-or-later       lgpl 2 1 or later
lgpl-2.1-only           lgpl 2 1 only
lgpl-2.0-or-later       lgpl 2 0 or later
lgpl-2.0-only           lgpl 2 0 only
agpl-3.0-or-later       agpl 3 0 or later
agpl-3.0-only           agpl 3 0 only
gfdl-1.3-or-later       gfdl 1 3 or later
gfdl-1.3                gfdl 1 3(?: only)?
gfdl-1.2                gfdl 1 2(?: only)?
gpl-3.0-or-later        gnu general public license (?:as published by the free software foundation )?(?:either )?version 3(?: of the license)? or (?:at your option )?any later version
gpl-2.0-or-later        gnu general public license (?:as published by the free software foundation )?(?:either )?version 2(?: of the license)? or (?:at your option )?any later version
gpl-2.0-or-later        gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
lgpl-2.1-or-later       gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1(?: of the license)? or (?:at your option )?any later version
lgpl-3.0-or-later       gnu lesser general public license (?:as published by the free software foundation )?(?:either )?version 3(?: of the license)? or (?:at your option )?any later version
lgpl-2.0-or-later       gnu library general public license (?:as published by the free software foundation )?(?:either )?version 2(?: of the license)? or (?:at your option )?any later version
agpl-3.0-or-later       gnu affero general public license (?:as published by the free software foundation )?(?:either )?version 3(?: of the license)? or (?:at your option )?any later version
gpl-3.0                 gnu general public license (?:gpl )?(?:as published by the free software foundation )?(?:v|version )?3(?: 0)?
gpl-2.0                 gnu general public license (?:gpl )?(?:as published by the free software foundation )?(?:v|version )?2(?: 0)?
gpl-1.0                 gnu general public license (?:gpl )?(?:v|version )?1(?: 0)?
lgpl-3.0                gnu lesser general public license (?:lgpl )?(?:v|version )?3(?: 0)?
lgpl-2.1                gnu lesser general public license (?:lgpl )?(?:v|version )?2 1
lgpl-2.0                gnu library general public license (?:lgpl )?(?:v|version )?2(?: 0)?
agpl-3.0                gnu affero general public license (?:agpl )?(?:v|version )?3(?: 0)?
gpl-3.0                 gpl ?v?3(?: 0)?
gpl-2.0                 gpl ?v?2(?: 0)?
gpl-3.0                 gplv3
gpl-2.0                 gplv2
lgpl-3.0                lgpl ?v?3(?: 0)?
lgpl-2.1                lgpl ?v?2 1
lgpl-3.0                lgplv3
lgpl-2.1                lgplv2 1
agpl-3.0                agpl ?v?3(?: 0)?
agpl-3.0                agplv3
apache-2.0              apache license (?:v|version )?2(?: 0)?
apache-1.1              apache (?:software )?license (?:v|version )?1 1
apache-1.0              apache (?:software )?license (?:v|version )?1 0
apache-2.0              apache (?:software license )?2 0
apache-2.0              apache org licenses license 2 0
apache-2.0              asl 2 0
apache-2.0              al2 0
mit-0                   mit 0
mit-0                   mit no attribution
mit-modern              mit modern variant
mit                     mit license
mit                     mit licence
mit                     mit licensed
mit                     mit style license
mit                     expat license
mit                     opensource org licenses mit
bsd-4-clause            bsd 4 clause
bsd-3-clause            bsd 3 clause
bsd-2-clause            bsd 2 clause
bsd-1-clause            bsd 1 clause
0bsd                    bsd zero clause
0bsd                    0bsd
bsd-3-clause            revised bsd license
bsd-3-clause            modified bsd license
bsd-3-clause            new bsd license
bsd-2-clause            simplified bsd license
bsd-2-clause            freebsd license
bsd-4-clause            original bsd license
bsd-3-clause            three clause bsd
bsd-2-clause            two clause bsd
mpl-2.0                 mozilla public license (?:v|version )?2(?: 0)?
mpl-1.1                 mozilla public license (?:v|version )?1 1
mpl-1.0                 mozilla public license (?:v|version )?1 0
mpl-2.0                 mpl ?2 0
mpl-1.1                 mpl ?1 1
mpl-2.0                 mozilla org mpl 2 0
epl-2.0                 eclipse public license (?:v|version )?2(?: 0)?
epl-1.0                 eclipse public license (?:v|version )?1(?: 0)?
epl-2.0                 epl ?2 0
epl-1.0                 epl ?1 0
cddl-1.1                common development and distribution license (?:cddl )?(?:v|version )?1 1
cddl-1.0                common development and distribution license (?:cddl )?(?:v|version )?1 0
cddl-1.1                cddl 1 1
cddl-1.0                cddl 1 0
cpl-1.0                 common public license (?:v|version )?1 0
eupl-1.2                european union public licen[cs]e (?:eupl )?(?:v|version )?1 2
eupl-1.1                european union public licen[cs]e (?:eupl )?(?:v|version )?1 1
eupl-1.2                eupl 1 2
eupl-1.1                eupl 1 1
artistic-2.0            artistic license (?:v|version )?2(?: 0)?
artistic-1.0            artistic license (?:v|version )?1(?: 0)?
artistic-2.0            artistic 2 0
osl-3.0                 open software license (?:v|version )?3(?: 0)?
osl-3.0                 osl 3 0
afl-3.0                 academic free license (?:v|version )?3(?: 0)?
afl-2.1                 academic free license (?:v|version )?2 1
bsl-1.0                 boost software license(?: (?:v|version )?1 0)?
bsl-1.0                 boost org license 1 0
busl-1.1                business source license(?: (?:v|version )?1 1)?
busl-1.1                busl 1 1
sspl-1.0                server side public license
sspl-1.0                sspl 1 0
elastic-2.0             elastic license (?:v|version )?2(?: 0)?
ms-pl                   microsoft public license
ms-rl                   microsoft reciprocal license
ofl-1.1                 sil open font license(?: (?:v|version )?1 1)?
ofl-1.1                 ofl 1 1
lppl-1.3c               latex project public license(?: (?:v|version )?1 3c?)?
psf-2.0                 python software foundation license(?: (?:v|version )?2)?
python-2.0              python 2 0 license
php-3.01                php license (?:v|version )?3 01
php-3.0                 php license (?:v|version )?3 0
ruby                    ruby license
zlib                    zlib license
zlib                    zlib libpng license
libpng                  libpng license
openssl                 openssl license
ssleay                  ssleay license
curl                    curl license
isc                     isc licen[cs]e
icu                     icu license
unicode                 unicode license
unicode                 unicode terms of use
w3c                     w3c software (?:notice and )?license
x11                     x11 license
ncsa                    university of illinois ncsa open source license
ncsa                    ncsa open source license
upl-1.0                 universal permissive license(?: (?:v|version )?1 0)?
wtfpl                   do what the fuck you want to public license
wtfpl                   wtfpl
unlicense               unlicense
unlicense               unlicense org
beerware                beer ware license
beerware                beerware
json                    json license
vim                     vim license
postgresql              postgresql licen[cs]e
blueoak-1.0.0           blue oak model license
mulan-psl-2.0           mulan permissive software license(?: (?:v|version )?2)?
mulan-psl-2.0           mulanpsl 2 0
qpl-1.0                 q public license
sleepycat               sleepycat license
watcom-1.0              sybase open watcom public license
nasa-1.3                nasa open source agreement
cecill-2.1              cecill (?:v|version )?2 1
cecill-b                cecill b
cecill-c                cecill c
apsl-2.0                apple public source license(?: (?:v|version )?2 0)?
ipl-1.0                 ibm public license
intel                   intel open source license
cpal-1.0                common public attribution license
eudatagrid              eu datagrid software license
cc-by-nc-nd-4.0         cc by nc nd 4 0
cc-by-nc-nd-3.0         cc by nc nd 3 0
cc-by-nc-sa-4.0         cc by nc sa 4 0
cc-by-nc-sa-3.0         cc by nc sa 3 0
cc-by-nc-4.0            cc by nc 4 0
cc-by-nc-3.0            cc by nc 3 0
cc-by-nd-4.0            cc by nd 4 0
cc-by-nd-3.0            cc by nd 3 0
cc-by-sa-4.0            cc by sa 4 0
cc-by-sa-3.0            cc by sa 3 0
cc-by-sa-2.5            cc by sa 2 5
cc-by-4.0               cc by 4 0
cc-by-3.0               cc by 3 0
cc-by-2.0               cc by 2 0
cc-by-nc-nd             cc by nc nd
cc-by-nc-sa             cc by nc sa
cc-by-nc                cc by nc
cc-by-nd                cc by nd
cc-by-sa                cc by sa
cc0-1.0                 cc0 1 0
cc0-1.0                 cc0
cc0-1.0                 creative commons (?:zero|cc0)(?: 1 0)?
cc-by-nc-nd             creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: license)?(?: [1-4] [05])?
cc-by-nc-sa             creative commons attribution non ?commercial share ?alike(?: license)?(?: [1-4] [05])?
cc-by-nc                creative commons attribution non ?commercial(?: license)?(?: [1-4] [05])?
cc-by-nd                creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: license)?(?: [1-4] [05])?
cc-by-sa-4.0            creative commons attribution share ?alike (?:license )?(?:version )?4 0
cc-by-sa-3.0            creative commons attribution share ?alike (?:license )?(?:version )?3 0
cc-by-sa                creative commons attribution share ?alike(?: license)?
cc-by-4.0               creative commons attribution (?:international )?(?:license )?(?:version )?4 0
cc-by-3.0               creative commons attribution (?:unported )?(?:license )?(?:version )?3 0
cc-by                   creative commons attribution(?: license)?
cc-by-nc-nd             creativecommons org licenses by nc nd
cc-by-nc-sa             creativecommons org licenses by nc sa
cc-by-nc                creativecommons org licenses by nc
cc-by-nd                creativecommons org licenses by nd
cc-by-sa                creativecommons org licenses by sa
cc-by                   creativecommons org licenses by
cc0-1.0                 creativecommons org publicdomain zero
public-domain           creativecommons org publicdomain mark
creative-commons        creative commons licen[cs]ed?
odbl-1.0                open (?:data commons open )?database license
odbl-1.0                odbl 1 0
odbl-1.0                odbl
odc-by-1.0              open data commons attribution license
pddl-1.0                public domain dedication and license
cdla-permissive         community data license agreement permissive
cdla-sharing            community data license agreement sharing
ogl-uk-3.0              open government licen[cs]e(?: (?:v|version )?3 0)?
gfdl                    gnu free documentation license
lgpl                    gnu lesser general public license
lgpl                    gnu library general public license
agpl                    gnu affero general public license
gpl                     gnu general public license
gpl                     gnu gpl
lgpl                    gnu lgpl
apache                  apache license
apache                  apache software license
bsd                     bsd licen[cs]ed?
bsd                     bsd style license
mpl                     mozilla public license
epl                     eclipse public license
artistic                artistic license
cc-by                   cc by
mit                     permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc                     permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd                     redistribution and use in source and binary forms with or without modification are permitted
bsd                     redistributions of source code must retain the above copyright notice
bsd                     redistributions in binary form must reproduce the above copyright notice
bsd-3-clause            neither the name of (?:\S+ ){1,12}?may be used to endorse or promote products derived from this software
bsd-4-clause            advertising materials mentioning features or use of this software must display
no-warranty             software is provided as is without warranty of any kind express or implied
zlib                    altered source versions must be plainly marked as such
unlicense               free and unencumbered software released into the public domain
public-domain           dedicated to the public domain
public-domain           released (?:in)?to the public domain
public-domain           public domain(?: dedication| mark)
all-rights-reserved     all rights reserved
proprietary             proprietary and confidential
proprietary             unauthorized (?:copying|reproduction|distribution) of this (?:file|document|text)
proprietary             may not be (?:reproduced|copied|redistributed) without (?:prior )?(?:written )?permission
"""
