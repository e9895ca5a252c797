"""A hand-sized set of landed CSV files covering every accept/reject branch.

The rows are made up for the tests: copies, conflicting attributes, padded
text, unparsable numbers and dates, null ids and non-positive amounts.
"""

import os

CSV = {
    "customers": """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01310," North Bay "," nb "
c1,u1,01310," North Bay "," nb "
c2,u2,20040,Westport,wp
c2,u2,20040,Eastport,wp
c3,u3,abc,Hilltop,
,u4,30100,Lakeside,lk
,u4,30100,Lakeside,lk
""",
    "orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2024-01-30 10:00:00,,,,
o1,c1,delivered,2024-01-30 10:00:00,,,,
o2,c2,canceled,2024-01-31 23:59:59,,,,
o3,c1,delivered,2024-02-02 00:00:00,,,,
o4,c9,shipped,2024-02-02 12:00:00,,,,
o5,c3,delivered,2024-02-03 08:00:00,,,,
o6,c1,delivered,not-a-date,,,,
o7,,delivered,2024-02-03 09:00:00,,,,
,c2,delivered,2024-02-03 10:00:00,,,,
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,,10.00,2.00
o1,1,p1,s1,,10.00,2.00
o1,2,p1,s1,,10.00,2.00
o1,3,p2,s2,,5.50,1.00
o2,1,p2,s2,,20.00,
o3,1,p3,s1,,7.25,0.75
o3,2,p3,s2,,8.00,1.00
o4,1,p9,s9,,30.00,3.00
o6,1,p1,s1,,4.00,1.00
o1,4,p3,s1,,0,1.00
o1,5,p3,s1,,-1.00,1.00
o1,6,,s1,,3.00,1.00
o1,7,p3,,,3.00,1.00
,1,p1,s1,,,1.00
o1,8,p3,s1,,,1.00
""",
    "payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,card,1,30.50
o1,1,card,1,30.50
o2,1,voucher,1,0
,1,card,2,9.00
o3,1,transfer,1,
""",
    "products": """product_id,product_category_name
p1," Beverages "
p1,beverages
p2,SNACKS
p3,
,dairy
""",
    "sellers": """seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,11000,"Harbor ",nb
s2,12000,MILLTOWN,wp
,13000,Nowhere,xx
""",
}


def write_fixture(root: str) -> dict[str, str]:
    """Write one landed CSV per source under ``root``; returns source -> folder."""
    from saleslake.sources.contracts import CONTRACTS

    folders = {}
    for source, text in CSV.items():
        folder = os.path.join(root, "landing", source, "2024-02-05")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{CONTRACTS[source].file_stem}.000.csv"), "w") as fh:
            fh.write(text)
        folders[source] = folder
    return folders
