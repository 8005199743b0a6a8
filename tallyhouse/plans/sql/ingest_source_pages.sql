SELECT
    unnest(json_transform(record, '{
        "invoice_line_no": "VARCHAR",
        "date": "VARCHAR",
        "store": "VARCHAR",
        "name": "VARCHAR",
        "address": "VARCHAR",
        "city": "VARCHAR",
        "zipcode": "VARCHAR",
        "county": "VARCHAR",
        "category_name": "VARCHAR",
        "vendor_no": "VARCHAR",
        "vendor_name": "VARCHAR",
        "itemno": "VARCHAR",
        "im_desc": "VARCHAR",
        "pack": "VARCHAR",
        "bottle_volume_ml": "VARCHAR",
        "state_bottle_cost": "VARCHAR",
        "state_bottle_retail": "VARCHAR",
        "sale_bottles": "VARCHAR",
        "sale_dollars": "VARCHAR",
        "sale_liters": "VARCHAR",
        "sale_gallons": "VARCHAR"
    }')),
    month_start,
    response_id
FROM winning_records
