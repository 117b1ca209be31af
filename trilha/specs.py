"""Table specifications for the travel-spending deliveries.

Everything the engine knows about the four delivered files lives here as plain data:
the file names, the raw text tables with their delivered CSV headers, and the typed
Silver tables with the rule attached to each column. Operators take these specs as
arguments, so another delivery format is another set of specs, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw tables: (plain column name, delivered CSV header), in delivered header order.
# The headers must match the delivered files exactly, including the trailing space of the
# legs table's first header and the missing accents in some payment and ticket headers.
RAW_VIAGEM = (
    ("identificador_processo_viagem", "Identificador do processo de viagem"),
    ("numero_proposta_pcdp", "Número da Proposta (PCDP)"),
    ("situacao", "Situação"),
    ("viagem_urgente", "Viagem Urgente"),
    ("justificativa_urgencia_viagem", "Justificativa Urgência Viagem"),
    ("codigo_orgao_superior", "Código do órgão superior"),
    ("nome_orgao_superior", "Nome do órgão superior"),
    ("codigo_orgao_solicitante", "Código órgão solicitante"),
    ("nome_orgao_solicitante", "Nome órgão solicitante"),
    ("cpf_viajante", "CPF viajante"),
    ("nome", "Nome"),
    ("cargo", "Cargo"),
    ("funcao", "Função"),
    ("descricao_funcao", "Descrição Função"),
    ("periodo_data_inicio", "Período - Data de início"),
    ("periodo_data_fim", "Período - Data de fim"),
    ("destinos", "Destinos"),
    ("motivo", "Motivo"),
    ("valor_diarias", "Valor diárias"),
    ("valor_passagens", "Valor passagens"),
    ("valor_devolucao", "Valor devolução"),
    ("valor_outros_gastos", "Valor outros gastos"),
)

RAW_PAGAMENTO = (
    ("identificador_processo_viagem", "Identificador do processo de viagem"),
    ("numero_proposta_pcdp", "Número da Proposta (PCDP)"),
    ("codigo_orgao_superior", "Código do órgão superior"),
    ("nome_orgao_superior", "Nome do órgão superior"),
    ("codigo_orgao_pagador", "Codigo do órgão pagador"),
    ("nome_orgao_pagador", "Nome do órgao pagador"),
    ("codigo_unidade_gestora_pagadora", "Código da unidade gestora pagadora"),
    ("nome_unidade_gestora_pagadora", "Nome da unidade gestora pagadora"),
    ("tipo_pagamento", "Tipo de pagamento"),
    ("valor", "Valor"),
)

RAW_PASSAGEM = (
    ("identificador_processo_viagem", "Identificador do processo de viagem"),
    ("numero_proposta_pcdp", "Número da Proposta (PCDP)"),
    ("meio_transporte", "Meio de transporte"),
    ("pais_origem_ida", "País - Origem ida"),
    ("uf_origem_ida", "UF - Origem ida"),
    ("cidade_origem_ida", "Cidade - Origem ida"),
    ("pais_destino_ida", "País - Destino ida"),
    ("uf_destino_ida", "UF - Destino ida"),
    ("cidade_destino_ida", "Cidade - Destino ida"),
    ("pais_origem_volta", "País - Origem volta"),
    ("uf_origem_volta", "UF - Origem volta"),
    ("cidade_origem_volta", "Cidade - Origem volta"),
    ("pais_destino_volta", "Pais - Destino volta"),
    ("uf_destino_volta", "UF - Destino volta"),
    ("cidade_destino_volta", "Cidade - Destino volta"),
    ("valor_passagem", "Valor da passagem"),
    ("taxa_servico", "Taxa de serviço"),
    ("data_emissao_compra", "Data da emissão/compra"),
    ("hora_emissao_compra", "Hora da emissão/compra"),
)

RAW_TRECHO = (
    ("identificador_processo_viagem", "Identificador do processo de viagem "),
    ("numero_proposta_pcdp", "Número da Proposta (PCDP)"),
    ("sequencia_trecho", "Sequência Trecho"),
    ("origem_data", "Origem - Data"),
    ("origem_pais", "Origem - País"),
    ("origem_uf", "Origem - UF"),
    ("origem_cidade", "Origem - Cidade"),
    ("destino_data", "Destino - Data"),
    ("destino_pais", "Destino - País"),
    ("destino_uf", "Destino - UF"),
    ("destino_cidade", "Destino - Cidade"),
    ("meio_transporte", "Meio de transporte"),
    ("numero_diarias", "Número Diárias"),
    ("missao", "Missao?"),
)


@dataclass(frozen=True)
class RawTable:
    """A raw text table and the delivered file that feeds it."""

    name: str
    file_name: str
    load_order: int
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def header(self) -> list[str]:
        return [h for _, h in self.columns]


# Delivered file name of each raw table, in load order: trips first, then their children.
RAW_TABLES = (
    RawTable("raw_viagem", "2025_Viagem.csv", 1, RAW_VIAGEM),
    RawTable("raw_pagamento", "2025_Pagamento.csv", 2, RAW_PAGAMENTO),
    RawTable("raw_passagem", "2025_Passagem.csv", 3, RAW_PASSAGEM),
    RawTable("raw_trecho", "2025_Trecho.csv", 4, RAW_TRECHO),
)
RAW_BY_NAME = {t.name: t for t in RAW_TABLES}
RAW_BY_FILE = {t.file_name: t for t in RAW_TABLES}


@dataclass(frozen=True)
class Column:
    """One Silver column: where it comes from, its type, and its rules.

    kind is one of 'text', 'decimal', 'date', 'int'. max_length applies to text.
    required marks NOT NULL; nonnegative marks a CHECK (col >= 0) that NULL passes.
    """

    name: str
    source: str | None
    kind: str = "text"
    max_length: int | None = None
    required: bool = False
    nonnegative: bool = False


@dataclass(frozen=True)
class SilverTable:
    name: str
    raw: str
    columns: tuple[Column, ...]
    identity: str | None = None
    primary_key: str | None = None
    unique: tuple[str, ...] = field(default_factory=tuple)
    foreign_key: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _text(name, source, n, required=False):
    return Column(name, source, "text", max_length=n, required=required)


def _money(name, source, nonnegative=False):
    return Column(name, source, "decimal", nonnegative=nonnegative)


SILVER_VIAGEM = SilverTable(
    "silver_viagem",
    "raw_viagem",
    (
        _text("id_viagem", "identificador_processo_viagem", 20, required=True),
        _text("num_proposta", "numero_proposta_pcdp", 20),
        _text("situacao", "situacao", 50),
        _text("viagem_urgente", "viagem_urgente", 5),
        _text("cod_orgao_superior", "codigo_orgao_superior", 20),
        _text("nome_orgao_superior", "nome_orgao_superior", 255, required=True),
        _text("nome_viajante", "nome", 255),
        _text("cargo", "cargo", 255),
        Column("data_inicio", "periodo_data_inicio", "date"),
        Column("data_fim", "periodo_data_fim", "date"),
        _text("destinos", "destinos", 4000),
        _text("motivo", "motivo", 4000),
        _money("valor_diarias", "valor_diarias", nonnegative=True),
        _money("valor_passagens", "valor_passagens"),
        _money("valor_devolucao", "valor_devolucao"),
        _money("valor_outros_gastos", "valor_outros_gastos"),
    ),
    primary_key="id_viagem",
)

SILVER_PAGAMENTO = SilverTable(
    "silver_pagamento",
    "raw_pagamento",
    (
        _text("id_viagem", "identificador_processo_viagem", 20, required=True),
        _text("num_proposta", "numero_proposta_pcdp", 20),
        _text("nome_orgao_pagador", "nome_orgao_pagador", 255),
        _text("nome_ug_pagadora", "nome_unidade_gestora_pagadora", 255),
        _text("tipo_pagamento", "tipo_pagamento", 50, required=True),
        _money("valor", "valor", nonnegative=True),
    ),
    identity="id_pagamento",
    foreign_key="id_viagem",
)

SILVER_PASSAGEM = SilverTable(
    "silver_passagem",
    "raw_passagem",
    (
        _text("id_viagem", "identificador_processo_viagem", 20, required=True),
        _text("meio_transporte", "meio_transporte", 50),
        _text("pais_origem_ida", "pais_origem_ida", 60),
        _text("uf_origem_ida", "uf_origem_ida", 40),
        _text("cidade_origem_ida", "cidade_origem_ida", 80),
        _text("pais_destino_ida", "pais_destino_ida", 60),
        _text("uf_destino_ida", "uf_destino_ida", 40),
        _text("cidade_destino_ida", "cidade_destino_ida", 80),
        _money("valor_passagem", "valor_passagem", nonnegative=True),
        _money("taxa_servico", "taxa_servico", nonnegative=True),
        Column("data_emissao", "data_emissao_compra", "date"),
    ),
    identity="id_passagem",
    foreign_key="id_viagem",
)

SILVER_TRECHO = SilverTable(
    "silver_trecho",
    "raw_trecho",
    (
        _text("id_viagem", "identificador_processo_viagem", 20, required=True),
        Column("sequencia_trecho", "sequencia_trecho", "int"),
        Column("origem_data", "origem_data", "date"),
        _text("origem_uf", "origem_uf", 40),
        _text("origem_cidade", "origem_cidade", 80),
        Column("destino_data", "destino_data", "date"),
        _text("destino_uf", "destino_uf", 40),
        _text("destino_cidade", "destino_cidade", 80),
        _text("meio_transporte", "meio_transporte", 50),
        _money("numero_diarias", "numero_diarias", nonnegative=True),
    ),
    identity="id_trecho",
    unique=("id_viagem", "sequencia_trecho"),
    foreign_key="id_viagem",
)

SILVER_TABLES = (SILVER_VIAGEM, SILVER_PAGAMENTO, SILVER_PASSAGEM, SILVER_TRECHO)
SILVER_BY_NAME = {t.name: t for t in SILVER_TABLES}

# Traveller name used when the identity is withheld.
CONFIDENTIAL_NAME = "Informações protegidas por sigilo"
# Trip status meaning the trip was not carried out.
NOT_CARRIED_OUT = "Não realizada"
