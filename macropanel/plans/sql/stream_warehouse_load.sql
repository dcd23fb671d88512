-- uses: warehouse_load
SELECT * FROM warehouse_load
