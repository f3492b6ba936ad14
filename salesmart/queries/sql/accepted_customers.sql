-- The customer records that fit the dimension.
SELECT line_no, received_at,
       {'customer_id': cells['customer_id'], 'customer_name': cells['customer_name'],
        'email': cells['email'], 'phone_number': cells['phone_number'],
        'address_line1': cells['address_line1'], 'city': cells['city'],
        'country': cells['country'], 'postcode': cells['postcode'],
        'loyalty_card': cells['loyalty_card']} AS record
FROM $raw_records ANTI JOIN $rejected_rows USING (source_name, line_no)
WHERE source_name = 'customers'
