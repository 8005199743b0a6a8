SELECT md5(store_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S+00')) AS store_sk, * FROM store_versions
