SELECT * FROM dish_sales
