select variant, page::bigint as pos,
    p[20] as ps20, p[19] as ps19, p[18] as ps18, p[17] as ps17, p[16] as ps16,
    p[15] as ps15, p[14] as ps14, p[13] as ps13, p[12] as ps12, p[11] as ps11,
    p[10] as ps10, p[9] as ps9, p[8] as ps8, p[7] as ps7, p[6] as ps6,
    p[5] as ps5, p[4] as ps4, p[3] as ps3, p[2] as ps2, p[1] as ps1
from (select variant, page, list(packed order by rank) as p from list_slots group by all)
