"""Schemas of the stored tables and the fixed vocabularies of the sales domain."""

from __future__ import annotations

TENANT = "ExCompanyId"
MONTH_KEY = [TENANT, "Year", "Month"]

# Upload CSV headers, in the order the loader checks them.  This is also the
# order of names in the "missing columns" status message.
REQUIRED_HEADERS = [
    "Company Code", "Order Number", "Employee", "Product", "Product Category",
    "Client", "Client City", "Sale Date Time", "Product Cost", "Discount Amount",
    "Amount", "Total", "Form of payment",
]

# Header -> column of the Sales table.
HEADER_TO_COLUMN = {
    "Company Code": "CompanyCode",
    "Order Number": "OrderNumber",
    "Employee": "Employee",
    "Product": "Product",
    "Product Category": "ProductCategory",
    "Client": "Client",
    "Client City": "ClientCity",
    "Sale Date Time": "SaleDateTime",
    "Product Cost": "ProductCost",
    "Discount Amount": "DiscountAmount",
    "Amount": "Amount",
    "Total": "Total",
    "Form of payment": "FormPayment",
}

# Columns of the Sales table, in stored order.
SALES_COLUMNS = [
    "ExCompanyId", "CompanyCode", "OrderNumber", "Employee", "Product", "ProductCategory",
    "Client", "ClientCity", "SaleDateTime", "ProductCost", "DiscountAmount", "Amount",
    "Total", "FormPayment",
]

SALES_DDL = (
    "ExCompanyId INT, CompanyCode STRING, OrderNumber INT, Employee STRING, Product STRING, "
    "ProductCategory STRING, Client STRING, ClientCity STRING, SaleDateTime TIMESTAMP_NTZ, "
    "ProductCost DECIMAL(18,2), DiscountAmount DECIMAL(18,2), Amount DECIMAL(18,2), "
    "Total DECIMAL(18,2), FormPayment STRING"
)

MEASURE_COLUMNS = ["ProductCost", "DiscountAmount", "Amount", "Total"]
TEXT_COLUMNS = ["CompanyCode", "Employee", "Product", "ProductCategory", "Client",
                "ClientCity", "FormPayment"]

SEGMENT_COLUMNS = [
    "ExCompanyId", "Client", "Recency", "RecencyCluster", "Frequency", "FrequencyCluster",
    "Total", "TotalCluster", "OverallScore", "Segment", "RecencyText", "FrequencyText",
    "TotalText",
]

METRIC_COLUMNS = ["ExCompanyId", "Year", "Month", "ItemsSold", "TotalSales", "MediumTicket",
                  "OrderCount"]

UPLOADS_DDL = (
    "file_id BIGINT, ExCompanyId INT, payload STRING, file_name STRING, "
    "uploaded_at TIMESTAMP_NTZ, state INT, message STRING, processed_date TIMESTAMP_NTZ"
)

# One row per change of a file in the upload queue; a larger seq is a later change.
UPLOAD_LOG_DDL = (
    "seq BIGINT, file_id BIGINT, ExCompanyId INT, deleted BOOLEAN, payload STRING, "
    "file_name STRING, state INT, changed_at TIMESTAMP_NTZ"
)

# Upload queue states and their Portuguese messages, as shown to the uploader.
STATE_PENDING = 0
STATE_OK = 1
MESSAGE_OK = "Arquivo processado com sucesso"
MESSAGE_LOAD_ERROR = "Erro ao carregar o arquivo"          # states 109 and 113
MESSAGE_COLUMN_COUNT = "O arquivo precisa ter 13 colunas."  # state 110
MESSAGE_EMPTY = "O arquivo está vazio."                     # state 111
MESSAGE_MISSING_PREFIX = "As colunas ["                     # state 112, with the names
MESSAGE_MISSING_SUFFIX = "] não foram encontradas no arquivo."
MESSAGE_SAVE_ERROR = "Erro ao salvar as vendas."             # state 114

# Value segments by overall score (0..9) and the text labels of cluster ranks 0..3.
SEGMENT_LOW, SEGMENT_MID, SEGMENT_HIGH = "Valor Baixo", "Valor Médio", "Valor Alto"
RECENCY_LABELS = ["Inativo à muitíssimo tempo", "Inativo à muito tempo",
                  "Inativo à pouco tempo", "Ativo recentemente"]
FREQUENCY_LABELS = ["Frequência Baixíssima", "Frequência Baixa", "Frequência Média",
                    "Frequência Alta"]
TOTAL_LABELS = ["Receita Muito Baixa", "Receita Baixa", "Receita Média", "Receita Alta"]

# Stored columns are minute-precision timestamps within this range.
MIN_SALE_TIME = "1900-01-01 00:00:00"
MAX_SALE_TIME = "2079-06-06 23:59:00"
COMPANY_CODE_MAX = 6
TEXT_MAX = 100
