select if(variant = 'far', 'topsFarPacked.ps', 'topsPacked.ps') || rank as output_name,
    page::bigint as pos, packed
from list_slots
