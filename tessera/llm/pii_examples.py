"""A small labelled table for the personal-data model.

All sentences, numbers, names and keys are made up for this table.  A
labelled value stands in brackets behind its kind; everything else is
ordinary text, including numbers that are easily mistaken for personal data.
"""

EXAMPLES = """
call [phone:555-0142] before noon
phone: [phone:555-0119] or ask at the desk
my number is [phone:(212) 555-0187] thanks
tel. [phone:030 5550 1234] office hours only
fax [phone:0221 5550199] and wait
reach me at [phone:020 7946 0018] after six
mobile [phone:07700 900123] works best
call [phone:555.010.4477] now
phone [phone:1-800-555-0199] free of charge
téléphone [phone:01 99 00 12 34] le matin
teléfono [phone:91 555 01 23] por la tarde
ruf an: [phone:0151 55501234] danke
card [card:4000 1234 5678 9013] expires soon
visa [card:4000-1234-5678-9020] was charged
paid by card [card:5100123456789012] yesterday
karte [card:4000 1111 2222 3339] gesperrt
carte [card:4000123412341239] refusée
tarjeta [card:5100 1234 1234 1230] caducada
server ip [ip:2001:db8::8a2e:370:7334] is down
address [ip:fe80::1ff:fe23:4567:890a] seen in the log
login from [ip:2001:db8:0:1::42] failed
ping [ip:2001:db8:85a3::7] twice
write to [email:ana@localhost] for access
mail [email:root@buildhost] about the job
token = [secret:"9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"] do not share
api_key = [secret:"0a1b2c3d4e5f60718293a4b5c6d7e8f90a1b2c3d"] was leaked
secret: [secret:77aa88bb99cc00dd11ee22ff33aa44bb55cc66dd] in the config
password [secret:hunter2horse9battery] must change
passwort: [secret:Geheim2024Xy7] bitte ändern
key = [secret:"AKEY0EXAMPLE1234567890ABCD"] rotate it
token [secret:b7c1d2e3f4a5968778695a4b3c2d1e0f12345678] expired
the order 4829104857261948 was shipped
invoice 2023110500012345 is open
number 9807915762804499 in the list
and 1234567890123456 of the rest
parcel 00340434161094042557 is late
in 2021 there were 3 floods
about 12,000 people and 4.5 million birds
the meeting is at 10:30 on 2024-03-05
from 1914 to 1918 and 1939 to 1945
version 2.10.3 fixes issue 4512
page 12 of 340
it cost $19.99 or 17,50 euros
flight LH2041 leaves from gate B42
section 3.2.1 and table 4
the score was 3-2 after 90 minutes
a 4x4 with 16GB and 2TB
room 101 on floor 3
chapter 7 verses 12-19
temperature fell to -12.5 overnight
the A380 and the B52
isbn 978-3-16-148410-0 is out of print
see @reader and @writer for news
on 05.11.2023 at 9.15
ratio 16:9 with 1080p
he ran 42.195 km in 2:10:05
route 66 and highway 101
population 8336817 in 2020
commit 3f2a1bc closed it
lot 12345678 and batch 87654321
123 456
7 12 19 40
1000 2000 3000
555
the 12 345 rows
"""
