select page,
    c[20] as sim20, c[19] as sim19, c[18] as sim18, c[17] as sim17, c[16] as sim16,
    c[15] as sim15, c[14] as sim14, c[13] as sim13, c[12] as sim12, c[11] as sim11,
    c[10] as sim10, c[9] as sim9, c[8] as sim8, c[7] as sim7, c[6] as sim6,
    c[5] as sim5, c[4] as sim4, c[3] as sim3, c[2] as sim2, c[1] as sim1,
    n[20] as page20, n[19] as page19, n[18] as page18, n[17] as page17, n[16] as page16,
    n[15] as page15, n[14] as page14, n[13] as page13, n[12] as page12, n[11] as page11,
    n[10] as page10, n[9] as page9, n[8] as page8, n[7] as page7, n[6] as page6,
    n[5] as page5, n[4] as page4, n[3] as page3, n[2] as page2, n[1] as page1
from (
    select page, list(code order by rank) as c, list(neighbor order by rank) as n
    from list_slots
    where variant = 'near'
    group by page
)
