SELECT store_id, concat_ws(' ', city, channel, fulfillment_type) AS store_name, city, channel FROM stores
