-- uses: parts_for_sale
SELECT * FROM parts_for_sale WHERE sale_group = 'Жилье'
