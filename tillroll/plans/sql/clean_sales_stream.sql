-- The streamed clean table ends equal to the batch one.
{clean_sales}