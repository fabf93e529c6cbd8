-- The pattern of a 12-hour time such as 01/05/2018 01:30:00 PM, from the year 1 on.
('\d\d/\d\d/([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])'
 || ' (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
